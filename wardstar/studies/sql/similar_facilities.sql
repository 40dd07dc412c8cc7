WITH profiles AS (
    SELECT facility_name, apr_drg_code, count(*) AS n, sqrt(sum(n * n) OVER facility) AS norm,
           sum(sum(cents)) OVER facility / sum(n) OVER facility AS mean
    FROM kept_discharges
    GROUP BY facility_name, apr_drg_code
    WINDOW facility AS (PARTITION BY facility_name)
    QUALIFY sum(n) OVER facility >= 100
), pairs AS (
    SELECT own.facility_name, peer.facility_name AS peer_name,
           round(sum(own.n * peer.n) / max(own.norm * peer.norm), 6) AS similarity,
           max(own.mean / nullif(peer.mean, 0)) AS cost_ratio
    FROM profiles own
    JOIN profiles peer USING (apr_drg_code)
    WHERE own.facility_name <> peer.facility_name
    GROUP BY ALL
)
SELECT facility_name, peer_name,
       row_number() OVER (PARTITION BY facility_name ORDER BY similarity DESC, peer_name)::INTEGER
           AS peer_rank,
       similarity, cost_ratio
FROM pairs
QUALIFY peer_rank <= 5
