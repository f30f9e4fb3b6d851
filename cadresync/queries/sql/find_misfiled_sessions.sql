SELECT * FROM misfiled_sessions
