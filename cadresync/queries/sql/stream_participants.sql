SELECT data_diklat_id, count(DISTINCT pegawai_id) AS participants,
       count(DISTINCT pegawai_id) FILTER (keterangan IS NOT NULL) AS certified, max(pulled_at) AS last_pulled_at
FROM resolved_attendances
GROUP BY data_diklat_id
