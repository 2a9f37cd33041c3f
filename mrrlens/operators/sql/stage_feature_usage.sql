select u.usage_id, u.subscription_id, u.usage_date, u.feature_name, u.usage_count,
       u.usage_duration_secs, u.error_count, u.is_beta_feature
from crm_feature_usage u
where u.usage_id in (
    select usage_id from crm_feature_usage
    where usage_id is not null group by usage_id having count(*) = 1)
