-- with: feature_popularity, feature_stickiness
with j as (
    select p.*, s.adoption_gap, s.usage_intensity_gap, s.retention_rate, s.adoption_gap_normalized,
           s.usage_intensity_gap_normalized,
           (p.penetration_rate + p.usage_intensity_score + p.duration_engagement_score
            + p.frequency_consistency_score) / 4.0 as pop,
           0.4 * s.adoption_gap_normalized + 0.3 * s.usage_intensity_gap_normalized + 0.3 * s.retention_rate as stick
    from feature_popularity p join feature_stickiness s on s.feature_name = p.feature_name
    where p.feature_name is not null
)
select md5(customer_status || '-' || feature_name) as retention_metrics_key, customer_status, feature_name,
       is_beta_feature, users_count, round(penetration_rate * 100.0, 2) as penetration_pct, total_usage_events,
       round(total_usage_duration_secs / 60.0, 2) as total_usage_minutes,
       round(avg_months_with_usage, 2) as avg_months_with_usage, round(penetration_rate, 4) as penetration_score,
       round(usage_intensity_score, 4) as usage_intensity_score,
       round(duration_engagement_score, 4) as duration_engagement_score,
       round(frequency_consistency_score, 4) as frequency_consistency_score, round(pop, 4) as popularity_score,
       case when pop >= 0.75 then 'highly_popular' when pop >= 0.5 then 'moderately_popular'
            when pop >= 0.25 then 'somewhat_popular' else 'low_popularity' end as popularity_category,
       round(adoption_gap, 2) as adoption_gap, round(usage_intensity_gap, 2) as usage_intensity_gap,
       round(retention_rate, 2) as retention_rate, round(stick, 2) as stickiness_score,
       case when stick >= 75 then 'highly_sticky' when stick >= 50 then 'moderately_sticky'
            when stick >= 25 then 'somewhat_sticky' else 'low_stickiness' end as stickiness_category
from j
