SELECT response_id, employee_pos AS record_pos,
       entry ->> 'nip' AS nip, entry ->> 'nama' AS nama, entry ->> 'tanggal_lahir' AS tanggal_lahir,
       entry ->> 'golongan' AS golongan, entry ->> 'unit' AS unit, entry ->> 'kode_unit' AS kode_unit,
       entry ->> 'kode_unit_lama' AS kode_unit_lama, entry ->> 'kantor' AS kantor,
       entry ->> 'kode_kantor' AS kode_kantor, entry ->> 'kode_kantor_lama' AS kode_kantor_lama,
       entry ->> 'jabatan_struktural' AS jabatan_struktural,
       entry ->> 'tmt_jabatan_struktural' AS tmt_jabatan_struktural,
       entry ->> 'jabatan_fungsional' AS jabatan_fungsional,
       entry ->> 'tmt_jabatan_fungsional' AS tmt_jabatan_fungsional,
       entry ->> 'tmt_cpns' AS tmt_cpns, entry ->> 'tmt_pns' AS tmt_pns
FROM employee_entries
