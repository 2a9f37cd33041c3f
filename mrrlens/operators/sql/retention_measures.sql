-- with: retention_metrics
select customer_status, sum(users_count) as users_count, sum(total_usage_events) as total_usage_events,
       sum(total_usage_minutes) as total_usage_minutes, avg(popularity_score) as popularity_score,
       avg(stickiness_score) as stickiness_score, avg(penetration_pct) as penetration_pct,
       avg(retention_rate) as retention_rate, avg(adoption_gap) as adoption_gap,
       avg(usage_intensity_gap) as usage_intensity_gap
from retention_metrics group by customer_status
