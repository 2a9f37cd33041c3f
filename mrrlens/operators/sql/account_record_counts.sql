with ids as (
    select account_id from crm_subscriptions where account_id is not null
    union select account_id from crm_churn_events where account_id is not null
),
c as (
    select i.account_id,
           (select count(*) from crm_subscriptions s where s.account_id = i.account_id) as subs,
           (select count(end_date) from crm_subscriptions s where s.account_id = i.account_id) as ended,
           (select count(*) from crm_churn_events e where e.account_id = i.account_id) as churn
    from ids i
)
select account_id, 'SUBSCRIPTION_COUNT' as metric, subs::varchar as value,
       'Number of subscriptions of the account' as description from c
union all select account_id, 'ENDED_SUBSCRIPTION_COUNT', ended::varchar,
       'Number of subscriptions of the account with an end date' from c
union all select account_id, 'CHURN_EVENT_COUNT', churn::varchar, 'Number of churn events of the account' from c
