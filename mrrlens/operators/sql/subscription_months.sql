with b as (
    select date_trunc('month', min(start_date))::date as lo,
           coalesce(date_trunc('month', max(end_date))::date, date '2024-12-01') as hi
    from crm_subscriptions
),
spine as (
    select g.m::date as month_start
    from b, generate_series(b.lo::timestamp, b.hi::timestamp, interval 1 month) as g(m)
    where b.lo is not null and b.lo <= b.hi
)
select md5(s.subscription_id || '-' || strftime(sp.month_start, '%Y-%m-%d')) as mrr_month_key,
       s.subscription_id, s.account_id, s.plan_tier, s.seats, s.mrr_amount, s.start_date, s.end_date,
       s.is_trial, s.billing_frequency, sp.month_start,
       true as is_active,
       sp.month_start = date_trunc('month', s.start_date)::date as is_first_month,
       coalesce(sp.month_start = date_trunc('month', s.end_date)::date, false) as is_last_month,
       case when s.is_trial then 0.0
            when s.mrr_amount > 0 then s.mrr_amount
            when s.plan_tier = 'Enterprise' then s.seats * 100.0
            when s.plan_tier = 'Pro' then s.seats * 50.0
            when s.plan_tier = 'Basic' then s.seats * 25.0
            else 0.0 end as calculated_mrr,
       case when s.is_trial then 'Trial' when s.mrr_amount = 0 then 'Non-Revenue' else 'Revenue' end
         as revenue_status
from crm_subscriptions s
join spine sp
  on sp.month_start >= date_trunc('month', s.start_date)::date
 and (sp.month_start <= date_trunc('month', s.end_date)::date or s.end_date is null)
