-- uses: title_summary
SELECT row_number() OVER (ORDER BY appearances DESC, title)::INT AS place, title, appearances
FROM title_summary
QUALIFY place <= 20
