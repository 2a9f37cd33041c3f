-- with: trial_cohorts, tier_transitions
with months as (
    select g.m::date as month_start
    from generate_series(timestamp '2023-01-01', timestamp '2024-12-01', interval 1 month) as g(m)
),
sources as (select distinct referral_source from crm_accounts where referral_source is not null),
t_src as (
    select m.month_start, s.referral_source,
           count(distinct t.account_id) as trial_starts,
           count(distinct case when t.paid_start_date is not null then t.account_id end) as trial_conversions
    from months m cross join sources s
    join trial_cohorts t on t.conversion_month = m.month_start and t.referral_source = s.referral_source
    group by 1, 2
),
u_src as (
    select m.month_start, s.referral_source,
           count(distinct case when u.previous_tier = 'Basic' then u.account_id end) as basic_tier_accounts,
           count(distinct case when u.previous_tier = 'Pro' then u.account_id end) as pro_tier_accounts,
           count(distinct case when u.previous_tier = 'Basic' and u.is_upgrade then u.account_id end)
             as basic_to_higher_upgrades,
           count(distinct case when u.previous_tier = 'Pro' and u.is_upgrade then u.account_id end)
             as pro_to_enterprise_upgrades
    from months m cross join sources s
    join tier_transitions u on u.upgrade_month = m.month_start and u.referral_source = s.referral_source
    group by 1, 2
),
by_source as (
    select coalesce(t.month_start, u.month_start) as month_start,
           case when t.trial_starts > 0 then t.referral_source end as overall_or_referral_source,
           sum(coalesce(t.trial_starts, 0)) as trial_starts, sum(coalesce(t.trial_conversions, 0)) as trial_conversions,
           sum(coalesce(u.basic_tier_accounts, 0)) as basic_tier_accounts,
           sum(coalesce(u.pro_tier_accounts, 0)) as pro_tier_accounts,
           sum(coalesce(u.basic_to_higher_upgrades, 0)) as basic_to_higher_upgrades,
           sum(coalesce(u.pro_to_enterprise_upgrades, 0)) as pro_to_enterprise_upgrades
    from t_src t full join u_src u on t.month_start = u.month_start and t.referral_source = u.referral_source
    group by 1, 2
),
overall as (
    select m.month_start, 'Overall' as overall_or_referral_source,
           (select count(distinct account_id) from trial_cohorts t where t.conversion_month = m.month_start) as trial_starts,
           (select count(distinct account_id) from trial_cohorts t
             where t.conversion_month = m.month_start and t.paid_start_date is not null) as trial_conversions,
           (select count(distinct account_id) from tier_transitions u
             where u.upgrade_month = m.month_start and u.previous_tier = 'Basic') as basic_tier_accounts,
           (select count(distinct account_id) from tier_transitions u
             where u.upgrade_month = m.month_start and u.previous_tier = 'Pro') as pro_tier_accounts,
           (select count(distinct account_id) from tier_transitions u
             where u.upgrade_month = m.month_start and u.previous_tier = 'Basic' and u.is_upgrade) as basic_to_higher_upgrades,
           (select count(distinct account_id) from tier_transitions u
             where u.upgrade_month = m.month_start and u.previous_tier = 'Pro' and u.is_upgrade) as pro_to_enterprise_upgrades
    from months m
),
rows_ as (select * from by_source union all select * from overall)
select month_start, overall_or_referral_source, trial_starts, trial_conversions,
       round(trial_conversions / nullif(trial_starts, 0), 4) as trial_to_paid_conversion_rate,
       basic_tier_accounts, pro_tier_accounts, basic_to_higher_upgrades, pro_to_enterprise_upgrades,
       basic_to_higher_upgrades + pro_to_enterprise_upgrades as total_tier_upgrades,
       round((basic_to_higher_upgrades + pro_to_enterprise_upgrades)
             / nullif(basic_tier_accounts + pro_tier_accounts, 0), 4) as lower_to_higher_tier_conversion_rate
from rows_
where trial_starts > 0 or basic_tier_accounts > 0 or pro_tier_accounts > 0
