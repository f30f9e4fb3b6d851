SELECT r.kode_kantor AS asked_kode_kantor, r.nip AS asked_nip, e.* EXCLUDE (response_id)
FROM training_requests r JOIN training_entries e USING (response_id)
WHERE NOT transient AND EXISTS (
    SELECT 1 FROM pegawai p JOIN instansi i ON i.id = instansi_id
    WHERE p.kode = r.nip AND i.kode::VARCHAR = r.kode_kantor
)
