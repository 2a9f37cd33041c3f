-- with: stage_feature_usage, trial_cohorts
with names as (select distinct feature_name from stage_feature_usage where feature_name is not null),
used as (
    select distinct s.account_id, date_trunc('month', s.start_date)::date as conversion_month, u.feature_name
    from stage_feature_usage u join crm_subscriptions s using (subscription_id)
    where s.is_trial and u.usage_date between s.start_date and coalesce(s.end_date, u.usage_date)),
marked as (
    select n.feature_name, t.paid_start_date is not null as converted, u.account_id is not null as is_user
    from names n cross join trial_cohorts t
    left join used u on u.feature_name = n.feature_name and u.account_id = t.account_id
                    and u.conversion_month = t.conversion_month),
counts as (
    select feature_name, count(*) filter (where is_user) as user_trials,
           count(*) filter (where is_user and converted) as converted_user_trials,
           count(*) filter (where not is_user) as other_trials,
           count(*) filter (where not is_user and converted) as converted_other_trials
    from marked group by 1)
select *, converted_user_trials / user_trials as user_conversion_rate,
       converted_other_trials / nullif(other_trials, 0) as other_conversion_rate,
       (converted_user_trials / user_trials) / nullif(converted_other_trials / nullif(other_trials, 0), 0) as lift
from counts where user_trials > 0
