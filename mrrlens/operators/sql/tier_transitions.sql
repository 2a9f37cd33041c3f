with upgrades as (
    select account_id, subscription_id, start_date, plan_tier,
           row_number() over (partition by account_id order by start_date nulls first, subscription_id) as place
    from crm_subscriptions where upgrade_flag and not is_trial
),
levels(tier, level) as (values ('Basic', 1), ('Pro', 2), ('Enterprise', 3))
select date_trunc('month', own.start_date)::date as upgrade_month, accounts.referral_source, own.account_id, own.subscription_id,
       before.plan_tier as previous_tier, own.plan_tier as current_tier, coalesce(low.level < high.level, false) as is_upgrade
from upgrades own
join crm_accounts accounts on accounts.account_id = own.account_id
left join upgrades before on before.account_id = own.account_id and before.place + 1 = own.place
left join levels low on low.tier = before.plan_tier
left join levels high on high.tier = own.plan_tier
