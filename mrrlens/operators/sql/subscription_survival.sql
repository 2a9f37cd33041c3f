with used as (
    select plan_tier, coalesce(end_date <= date '2024-12-31', false) as has_ended,
           date_diff('month', start_date, least(coalesce(end_date, date '2024-12-31'), date '2024-12-31')) as age
    from crm_subscriptions
    where is_trial = false and start_date <= date '2024-12-31'
      and (end_date is null or end_date >= start_date)),
ages as (
    select plan_tier, unnest(generate_series(0, max(age))) as age_months from used group by plan_tier),
counts as (
    select a.plan_tier, a.age_months, count(*) as at_risk,
           count(*) filter (where u.has_ended and u.age = a.age_months) as ended
    from ages a join used u on u.plan_tier is not distinct from a.plan_tier and u.age >= a.age_months
    group by 1, 2)
select *, product(1 - ended / at_risk) over (partition by plan_tier order by age_months) as survival_rate
from counts
