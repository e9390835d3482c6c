-- All raw customers in the clean layout, with their load.
SELECT
    internal_customer_id AS customer_id,
    lower(email) AS email,
    (SELECT repaired FROM repairs WHERE raw = t.first_name) AS first_name,
    (SELECT repaired FROM repairs WHERE raw = t.last_name) AS last_name,
    phone,
    (SELECT parsed FROM registration_date_parse WHERE raw_text = t.registration_date)
        AS registration_date,
    if(lower(gender) IN ('f', 'female', 'm', 'male'), upper(gender[1]), 'U') AS gender,
    registration_channel,
    (SELECT repaired FROM repairs WHERE raw = t.city) AS city,
    (SELECT repaired FROM repairs WHERE raw = t.state) AS state,
    zip, preferred_store, preferred_channel, brand_name, member_type,
    (SELECT as_int FROM number_readings WHERE raw = t.member_points) AS member_points,
    load_no
FROM raw_customers t
