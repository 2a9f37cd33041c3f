-- with: churn_by_account, account_subscription_details, support_by_account
select c.account_id, c.account_name, c.industry, c.country, c.signup_date, c.referral_source, c.plan_tier,
       c.seats, c.is_trial, c.customer_churn_flag, c.customer_churn_date, c.latest_churn_reason,
       c.total_refund_amount, coalesce(d.total_subscriptions, 0) as total_subscriptions, d.upgrade_count,
       d.downgrade_count, coalesce(s.total_tickets, 0) as total_tickets,
       round(s.avg_satisfaction_score, 2) as avg_satisfaction_score,
       coalesce(s.avg_satisfaction_score <= 3, false) as has_low_satisfaction,
       coalesce(s.escalated_tickets > 0, false) as has_escalations,
       coalesce(s.tickets_last_90d >= 5, false) as high_ticket_volume
from churn_by_account c
left join account_subscription_details d on d.account_id = c.account_id
left join support_by_account s on s.account_id = c.account_id
