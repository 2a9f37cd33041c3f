-- with: stage_feature_usage
with used as (
    select feature_name, usage_date, usage_count, error_count from stage_feature_usage
    where feature_name is not null and usage_date is not null and usage_count is not null and error_count is not null),
days as (
    select feature_name, usage_date, sum(usage_count)::bigint as usage_count, sum(error_count)::bigint as error_count
    from used group by 1, 2),
earlier as (
    select d.feature_name, d.usage_date, sum(p.error_count) / nullif(sum(p.usage_count), 0) as rate
    from days d join days p on p.feature_name = d.feature_name
     and p.usage_date between d.usage_date - 28 and d.usage_date - 1
    group by 1, 2)
select d.*, error_count / nullif(usage_count, 0) as error_rate, e.rate as baseline_error_rate,
       error_count / nullif(usage_count, 0) - e.rate as error_rate_change
from days d left join earlier e using (feature_name, usage_date)
