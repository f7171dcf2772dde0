WITH payloads AS ${shared/latest_captures},
lookup AS (SELECT *, job_date AS day FROM ${config_last_wins})
FROM ${shared/records}
