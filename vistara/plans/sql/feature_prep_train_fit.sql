-- As feature_prep, with means learned from training rows only.
WITH s AS (
  SELECT *, substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 4) < '3333' AS is_test FROM passengers
),
m AS (SELECT AVG(age) AS age, AVG(fare) AS fare FROM s WHERE NOT is_test)
SELECT row_id, survived, travel_class, COALESCE(s.age, m.age) AS age, siblings_spouses, parents_children,
       COALESCE(s.fare, m.fare) AS fare,
       CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS sex_female, CASE WHEN sex = 'male' THEN 1 ELSE 0 END AS sex_male,
       CASE WHEN embarked = 'C' THEN 1 ELSE 0 END AS embarked_C, CASE WHEN embarked = 'Q' THEN 1 ELSE 0 END AS embarked_Q,
       CASE WHEN embarked = 'S' THEN 1 ELSE 0 END AS embarked_S, CASE WHEN embarked = 'X' THEN 1 ELSE 0 END AS embarked_X,
       is_test
FROM s, m
