WITH bookings AS (
    SELECT DISTINCT pegawai_id, id, diklat_id, tanggal_mulai::DATE AS starts, tanggal_selesai::DATE AS ends
    FROM peserta_diklat JOIN data_diklat ON id = data_diklat_id
    WHERE tanggal_mulai <= tanggal_selesai
)
SELECT pegawai_id, a.id AS session_a, b.id AS session_b, greatest(a.starts, b.starts) AS first_day,
       least(a.ends, b.ends) - first_day + 1 AS shared_days,
       coalesce(a.diklat_id = b.diklat_id, false) AS same_course
FROM bookings a JOIN bookings b USING (pegawai_id)
WHERE a.id < b.id AND shared_days >= 1
