-- with: feature_popularity
with f as (select distinct feature_name from feature_popularity),
w as (
    select f.feature_name,
           bool_or(p.is_beta_feature) as is_beta_feature,
           coalesce(max(case when p.customer_status = 'retained' then p.users_count end), 0) as retained_users,
           coalesce(max(case when p.customer_status = 'churned' then p.users_count end), 0) as churned_users,
           coalesce(max(case when p.customer_status = 'retained' then p.penetration_rate end), 0) * 100.0
             as retained_penetration_pct,
           coalesce(max(case when p.customer_status = 'churned' then p.penetration_rate end), 0) * 100.0
             as churned_penetration_pct,
           coalesce(max(case when p.customer_status = 'retained' then p.avg_usage_minutes_per_user end), 0)
             as retained_avg_usage_minutes,
           coalesce(max(case when p.customer_status = 'churned' then p.avg_usage_minutes_per_user end), 0)
             as churned_avg_usage_minutes
    from f join feature_popularity p on p.feature_name is not distinct from f.feature_name
    group by f.feature_name
),
x as (
    select *, retained_users + churned_users as total_feature_users,
           retained_penetration_pct - churned_penetration_pct as adoption_gap,
           retained_avg_usage_minutes - churned_avg_usage_minutes as usage_intensity_gap,
           retained_users * 100.0 / nullif(retained_users + churned_users, 0) as retention_rate
    from w
)
select feature_name, is_beta_feature, retained_users, churned_users, retained_penetration_pct,
       churned_penetration_pct, retained_avg_usage_minutes, churned_avg_usage_minutes, total_feature_users,
       adoption_gap, usage_intensity_gap, retention_rate,
       adoption_gap / greatest(1.0, max(abs(adoption_gap)) over ()) * 100.0 as adoption_gap_normalized,
       usage_intensity_gap / greatest(1.0, max(abs(usage_intensity_gap)) over ()) * 100.0
         as usage_intensity_gap_normalized,
       retention_rate as retention_rate_normalized
from x
