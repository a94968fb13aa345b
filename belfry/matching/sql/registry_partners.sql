-- Each record that a run sees, once for every partner it has then, or once with none.
with runs(run, cutoff) as (
    values
        (1, timestamptz '2026-02-01 00:00:00Z'),
        (2, timestamptz '2026-03-01 00:00:00Z'),
        (3, timestamptz 'infinity')
),
seen as (
    select *
    from resource_deliveries
    join runs on extracted_at < cutoff
    where source_table = 'pco_people'
    qualify row_number() over (
        partition by run, type, id
        order by updated_at desc nulls last, extracted_at desc, raw_id desc
    ) = 1
),
people as (select run, id as person from seen where type = 'Person'),
users as (
    select
        run, id::varchar as account, @norm(username) as email,
        regexp_replace(phone, '\D', '', 'g')[-10:] as digits
    from es_users
    join runs on extracted_at < cutoff
    qualify row_number() over (
        partition by run, id order by lastupdated desc nulls last, extracted_at desc, raw_id desc
    ) = 1
),
contacts as (
    select
        run, type, @link(person) as person, @attr(address) as address, @attr(number) as number,
        @boolean(primary) and not @boolean(blocked) as is_usable
    from seen
),
by_email as (
    select distinct c.run, person, account
    from contacts as c
    join people using (run, person)
    join users as u on u.run = c.run and email = @norm(address)
    where type = 'Email' and is_usable and email <> ''
),
by_phone as (
    select distinct c.run, person, account, digits
    from (select * from contacts anti join by_email using (run, person)) as c
    join people using (run, person)
    join (select * from users anti join by_email using (run, account)) as u
        on u.run = c.run and digits = regexp_replace(number, '\D', '', 'g')[-10:]
    where type = 'PhoneNumber' and length(digits) = 10
),
pairs as (
    select *, 'email_exact' as match_method from by_email
    union all
    select run, person, account, 'phone_exact' from by_phone
    qualify count(*) over (partition by run, digits) = 1
)
select run, 'pco' as source, person as record_id, 'es:' || account as partner, match_method
from people left join pairs using (run, person)
union all
select run, 'es', account, 'pco:' || person, match_method
from users left join pairs using (run, account)
