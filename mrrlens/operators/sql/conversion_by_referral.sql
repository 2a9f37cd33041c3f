-- with: trial_cohorts, tier_transitions
with months as (
    select g.m::date as month_start
    from generate_series(timestamp '2023-01-01', timestamp '2024-12-01', interval 1 month) as g(m)
),
t as (
    select conversion_month as month_start, coalesce(referral_source, 'Unknown') as referral_source,
           count(distinct account_id) as trial_starts,
           count(distinct case when paid_start_date is not null then account_id end) as trial_conversions
    from trial_cohorts group by 1, 2
),
u as (
    select upgrade_month as month_start, coalesce(referral_source, 'Unknown') as referral_source,
           count(distinct case when previous_tier in ('Basic', 'Pro') then account_id end) as lower_tier_accounts,
           count(distinct case when is_upgrade then account_id end) as tier_upgrades
    from tier_transitions group by 1, 2
),
trial_rows as (
    select m.month_start, coalesce(t.referral_source, 'Unknown') as referral_source,
           coalesce(t.trial_starts, 0) as trial_starts, coalesce(t.trial_conversions, 0) as trial_conversions
    from months m left join t on t.month_start = m.month_start
)
select r.month_start, r.referral_source, r.trial_starts, r.trial_conversions,
       round(r.trial_conversions / nullif(r.trial_starts, 0), 4) as trial_to_paid_conversion_rate,
       coalesce(u.lower_tier_accounts, 0) as lower_tier_accounts, coalesce(u.tier_upgrades, 0) as tier_upgrades,
       round(u.tier_upgrades / nullif(u.lower_tier_accounts, 0), 4) as lower_to_higher_tier_conversion_rate
from trial_rows r left join u on u.month_start = r.month_start and u.referral_source = r.referral_source
