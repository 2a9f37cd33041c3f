with b as (
    select date_trunc('month', min(start_date))::date as lo,
           coalesce(date_trunc('month', max(end_date))::date, date '2024-12-01') as hi
    from crm_subscriptions
)
select g.month_start::date as month_start
from b, generate_series(b.lo::timestamp, b.hi::timestamp, interval 1 month) as g(month_start)
where b.lo is not null and b.lo <= b.hi
