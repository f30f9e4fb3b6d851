WITH steps AS (
    SELECT nip, pull_date, lag(pull_date) OVER (PARTITION BY nip ORDER BY pull_date) AS previous_date
    FROM (SELECT DISTINCT nip, pull_date FROM training_records)
    QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT s.*, kursus, mulai, selesai, tahun, lokasi, keterangan
    FROM steps s JOIN training_records r ON r.nip = s.nip AND r.pull_date = s.pull_date
), earlier AS (
    SELECT s.*, kursus, mulai, selesai, tahun, lokasi, keterangan
    FROM steps s JOIN training_records r ON r.nip = s.nip AND r.pull_date = s.previous_date
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
