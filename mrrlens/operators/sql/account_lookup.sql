-- with: stage_accounts
select * from stage_accounts
