-- with: account_subscription_details
select * from account_subscription_details where latest_seats is null
