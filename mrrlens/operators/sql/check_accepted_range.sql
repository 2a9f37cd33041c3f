-- with: account_subscription_details
select * from account_subscription_details where latest_seats < 1 or latest_seats > 10000
