-- Numeric features: text dropped, sex and embarked one-hot, NULL numbers set to the whole-table mean.
WITH m AS (SELECT AVG(age) AS age, AVG(fare) AS fare FROM passengers)
SELECT row_id, survived, travel_class, COALESCE(p.age, m.age) AS age, siblings_spouses, parents_children,
       COALESCE(p.fare, m.fare) AS fare,
       CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS sex_female, CASE WHEN sex = 'male' THEN 1 ELSE 0 END AS sex_male,
       CASE WHEN embarked = 'C' THEN 1 ELSE 0 END AS embarked_C, CASE WHEN embarked = 'Q' THEN 1 ELSE 0 END AS embarked_Q,
       CASE WHEN embarked = 'S' THEN 1 ELSE 0 END AS embarked_S, CASE WHEN embarked = 'X' THEN 1 ELSE 0 END AS embarked_X
FROM passengers p, m
