-- The training feed with blanks as null.
SELECT seq, pulled_at, pulled_at::DATE AS pull_date,
       if(regexp_matches(COLUMNS(* EXCLUDE (seq, pulled_at)), '[^\t-\r\x{85}\p{Z}]'),
          COLUMNS(* EXCLUDE (seq, pulled_at)), NULL)
FROM training_feed
