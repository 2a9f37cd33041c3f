-- with: account_subscription_details
select * from account_subscription_details where not (total_subscriptions >= 1)
