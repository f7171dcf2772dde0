SELECT path, length, modified_at,
       ((epoch_us(TIMESTAMP '2025-01-08 12:00:00') - epoch_us(modified_at)) // 86400000000)::INT AS age_days
FROM store_objects
WHERE modified_at < TIMESTAMP '2025-01-07 12:00:00' AND path NOT LIKE '%/'
