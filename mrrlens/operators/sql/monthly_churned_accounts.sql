select date_trunc('month', e.churn_date)::date as month_start,
       count(distinct case when a.churn_flag then e.account_id end) as churned_accounts,
       count(distinct e.account_id) as cancelled_subscriptions,
       count(distinct case when e.reason_code = 'budget' then e.account_id end) as cancelled_for_budget,
       count(distinct case when e.reason_code = 'competitor' then e.account_id end) as cancelled_for_competitor,
       count(distinct case when e.reason_code = 'features' then e.account_id end) as cancelled_for_features,
       count(distinct case when e.reason_code = 'support' then e.account_id end) as cancelled_for_support,
       count(distinct case when e.reason_code = 'unknown' then e.account_id end) as cancelled_for_unknown,
       count(distinct case when e.reason_code = 'pricing' then e.account_id end) as cancelled_for_pricing,
       count(distinct case when a.plan_tier = 'Basic' then e.account_id end) as cancelled_basic,
       count(distinct case when a.plan_tier = 'Pro' then e.account_id end) as cancelled_pro,
       count(distinct case when a.plan_tier = 'Enterprise' then e.account_id end) as cancelled_enterprise,
       sum(e.refund_amount_usd) as total_refunds,
       count(distinct case when e.preceding_upgrade_flag then e.account_id end) as churned_after_upgrade,
       count(distinct case when e.preceding_downgrade_flag then e.account_id end) as churned_after_downgrade
from crm_churn_events e left join crm_accounts a on a.account_id = e.account_id
group by 1
