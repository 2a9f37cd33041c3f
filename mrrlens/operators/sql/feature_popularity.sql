-- with: account_feature_usage
with sizes as (
    select case when churn_flag then 'churned' else 'retained' end as customer_status, count(*) as n
    from crm_accounts group by 1
),
g as (
    select customer_status, feature_name, count(distinct account_id) as users_count,
           sum(usage_events) as total_usage_events, sum(usage_duration_secs) as total_usage_duration_secs,
           avg(months_with_usage) as avg_months_with_usage, bool_or(is_beta_feature) as is_beta_feature
    from account_feature_usage group by 1, 2
),
r as (
    select g.*, g.users_count / sz.n as penetration_rate,
           g.total_usage_events / g.users_count as intensity,
           g.total_usage_duration_secs / 60.0 / g.users_count as avg_usage_minutes_per_user
    from g join sizes sz using (customer_status)
)
select customer_status, feature_name, is_beta_feature, users_count, total_usage_events,
       total_usage_duration_secs, avg_months_with_usage, penetration_rate,
       intensity / nullif(max(intensity) over (partition by customer_status), 0) as usage_intensity_score,
       avg_usage_minutes_per_user / nullif(max(avg_usage_minutes_per_user) over (partition by customer_status), 0)
         as duration_engagement_score,
       avg_months_with_usage / nullif(max(avg_months_with_usage) over (partition by customer_status), 0)
         as frequency_consistency_score,
       avg_usage_minutes_per_user
from r
