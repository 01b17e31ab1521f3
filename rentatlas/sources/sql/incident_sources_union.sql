-- needs: typed_reports, incident_csv_ingest
SELECT neighborhood, year, month, count(*) AS reports, count(*) FILTER (from_annex) AS annex_reports,
       coalesce(sum(n_incidents), 0)::BIGINT AS incidents
FROM (
    SELECT neighborhood, year, month, n_incidents, false AS from_annex FROM typed_reports
    UNION ALL
    SELECT neighborhood, year, month, n_incidents, true FROM incident_csv_ingest WHERE outcome = 'ok'
)
WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
