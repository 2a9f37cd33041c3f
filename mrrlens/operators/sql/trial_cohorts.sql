select date_trunc('month', s.start_date)::date as conversion_month, a.referral_source, s.account_id,
       min(case when s.is_trial then s.start_date end) as trial_start_date,
       min(case when s.is_trial = false then s.start_date end) as paid_start_date,
       min(case when s.is_trial = false then s.plan_tier end) as first_paid_tier
from crm_subscriptions s join crm_accounts a on a.account_id = s.account_id
group by 1, 2, 3
having min(case when s.is_trial then s.start_date end) is not null
