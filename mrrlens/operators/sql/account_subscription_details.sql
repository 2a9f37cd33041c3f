with latest as (
    select account_id, plan_tier, seats,
           row_number() over (partition by account_id
                              order by start_date desc nulls last, subscription_id desc) as rn
    from crm_subscriptions
),
agg as (
    select account_id, count(distinct subscription_id) as total_subscriptions,
           min(start_date) as first_subscription_date, max(start_date) as last_subscription_date,
           count(case when upgrade_flag then 1 end) as upgrade_count,
           count(case when downgrade_flag then 1 end) as downgrade_count
    from crm_subscriptions group by account_id
)
select a.account_id, a.account_name, a.churn_flag as customer_churn_flag,
       coalesce(g.total_subscriptions, 0) as total_subscriptions, g.first_subscription_date,
       g.last_subscription_date, l.plan_tier as latest_plan_tier, l.seats as latest_seats,
       coalesce(g.upgrade_count, 0) as upgrade_count, coalesce(g.downgrade_count, 0) as downgrade_count
from crm_accounts a
left join agg g on g.account_id = a.account_id
left join latest l on l.account_id = a.account_id and l.rn = 1
