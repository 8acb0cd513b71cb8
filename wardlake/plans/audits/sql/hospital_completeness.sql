-- Hospitals without a city, rating, position or phone.
SELECT count(*) AS total_hospitals,
       count(*) - count(city) AS null_city,
       count(*) - count(overall_rating) AS null_rating,
       count(*) - count(latitude) AS null_latitude,
       count(*) - count(phone) AS null_phone
FROM hospitals
