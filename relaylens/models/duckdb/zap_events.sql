SELECT id AS event_id, pubkey AS zapper_pubkey, created_at, p_values[1] AS recipient_pubkey,
       [tag[2] FOR tag IN tags IF tag[1] = 'P'][1] AS zap_request_event_id, e_values[1] AS zapped_event_id,
       [tag[2] FOR tag IN tags IF tag[1] = 'bolt11'][1] AS bolt11_invoice, request_text AS zap_request_json,
       msats_by_position AS amount_msats, content, raw_payload
FROM sightings WHERE kind = 9735 AND arrived_at >= DATE '2023-12-31'
