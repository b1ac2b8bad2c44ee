-- uses: title_summary
SELECT title, first_date, last_date, (last_date - first_date)::INT AS stay_days,
       debut_rank, last_points, peak_points, appearances
FROM title_summary
