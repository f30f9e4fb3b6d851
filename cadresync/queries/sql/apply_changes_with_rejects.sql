SELECT seq, nip AS kode, if(EXISTS (SELECT 1 FROM pegawai WHERE kode = nip), 'update', 'insert') AS action,
       if(reason IS NULL, 'applied', 'rejected') AS outcome, reason
FROM checked_changes
