SELECT seq, pulled_at, nip, nama, tanggal_lahir, golongan FROM employee_feed
