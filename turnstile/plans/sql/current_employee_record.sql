-- Each employee's latest job: open before ended, then latest start, correction and id.
SELECT employee_id, trim(first_name) AS first_name, trim(last_name) AS last_name, job, department_id, club_id, start_date,
    end_date, end_date IS NULL AS employed
FROM employee_job
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY end_date DESC NULLS FIRST, start_date DESC, modified_utc_ts DESC, job_id DESC
) = 1
