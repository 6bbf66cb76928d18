-- One profile per user: latest registration, then smallest (age, profession, interests).
SELECT user_id, age, profession, interests FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_time DESC, age, profession COLLATE "C",
                                                         interests COLLATE "C") AS n
  FROM app_users) WHERE n = 1
