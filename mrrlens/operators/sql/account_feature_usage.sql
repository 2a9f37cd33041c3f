-- with: stage_feature_usage
select case when a.churn_flag then 'churned' else 'retained' end as customer_status, u.feature_name,
       s.account_id, count(distinct u.usage_id) as usage_events, sum(u.usage_count) as usage_count,
       sum(u.usage_duration_secs) as usage_duration_secs,
       count(distinct date_trunc('month', u.usage_date)) as months_with_usage,
       bool_or(u.is_beta_feature) as is_beta_feature
from stage_feature_usage u
join crm_subscriptions s on s.subscription_id = u.subscription_id
join crm_accounts a on a.account_id = s.account_id
group by 1, 2, 3
