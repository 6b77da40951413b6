SELECT * FROM $entries WHERE action_type = 'copy' AND status = 'ok' AND known_run
