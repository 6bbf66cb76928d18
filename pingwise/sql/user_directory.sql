-- Every user row without credentials.
SELECT user_id, username, full_name, email, phone_number, user_type, gender, age, profession, interests, country, city,
       CAST(registration_time AS TIMESTAMP) AS registration_time
FROM app_users
