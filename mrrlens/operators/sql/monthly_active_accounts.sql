with months as (
    select g.m::date as month_start
    from generate_series(timestamp '2023-01-01', timestamp '2024-12-01', interval 1 month) as g(m)
),
a as (
    select m.month_start,
           count(distinct s.account_id) as accounts_at_start,
           count(distinct s.subscription_id) as subscriptions_at_start,
           count(distinct case when s.plan_tier = 'Enterprise' then s.account_id end) as enterprise_at_start,
           count(distinct case when s.plan_tier = 'Pro' then s.account_id end) as pro_at_start,
           count(distinct case when s.plan_tier = 'Basic' then s.account_id end) as basic_at_start
    from months m
    join crm_subscriptions s
      on date_trunc('month', s.start_date)::date <= m.month_start
     and (s.end_date is null or m.month_start < date_trunc('month', s.end_date)::date)
    where s.is_trial = false
    group by m.month_start having count(s.account_id) > 0
)
select *, accounts_at_start - lag(accounts_at_start) over (order by month_start)
           as accounts_change_from_previous_month
from a
