WITH steps AS (
    SELECT pegawai_id, diklat_id AS from_diklat_id, lead(diklat_id) OVER in_order AS to_diklat_id,
           lead(tanggal_mulai::DATE) OVER in_order - tanggal_mulai::DATE AS gap
    FROM passes
    WHERE diklat_id IS NOT NULL AND tanggal_mulai IS NOT NULL
    WINDOW in_order AS (PARTITION BY pegawai_id ORDER BY tanggal_mulai, data_diklat_id)
)
SELECT from_diklat_id, to_diklat_id, count(*) AS moves, count(DISTINCT pegawai_id) AS employees,
       avg(gap) AS mean_gap_days, count(*) / sum(count(*)) OVER (PARTITION BY from_diklat_id) AS share
FROM steps
WHERE to_diklat_id IS NOT NULL
GROUP BY from_diklat_id, to_diklat_id
