"""Catalog descriptions of the published columns. A column name has the same meaning in every model."""

DESCRIPTIONS = {
    "id": "The event's id, as the relay sent it.",
    "event_id": "The id of the event that the row comes from.",
    "source_event_id": "The id of the contact list that names the followed key.",
    "note_id": "The id of the note.",
    "kind": "The event's kind: 0 profile, 1 note, 3 contact list, 6 repost, 7 reaction, 9735 zap.",
    "npub": "The account that the row is about: its npub, or its hex key where only that is known.",
    "pubkey_hex": "The account's key in hex digits.",
    "created_at": "When the event says it was created.",
    "created_date": "The UTC day of created_at.",
    "ingestion_date": "The day under which the source files the row.",
    "content": "The event's content, unparsed.",
    "tags": "The event's tags, each a name followed by values.",
    "relay_url": "The relay that delivered the row.",
    "sig": "The event's signature. It is not verified.",
    "raw_payload": "The JSON text as collected.",
    "username": "The profile's name; empty if it has none.",
    "description": "What the profile says about the account; empty if nothing.",
    "display_name": "The name that clients show.",
    "picture": "The address of the profile's picture.",
    "nip05": "The internet identifier that the profile claims.",
    "zapper_pubkey": "The key that signed the receipt, often a wallet service and not the payer.",
    "recipient_pubkey": "The key that was paid.",
    "zap_request_event_id": "The value of the receipt's P tag.",
    "zapped_event_id": "The event that the payment is for.",
    "bolt11_invoice": "The invoice that was paid. It is not decoded.",
    "zap_request_json": "The payment request, as JSON text.",
    "amount_msats": "The amount in the request, in thousandths of a sat.",
    "followed_pubkey_hex": "The key that is followed.",
    "relay_hint": "The relay on which the list expects the followed key.",
    "date": "The UTC day of the lists that dropped the key.",
    "unfollows": "How often the key was dropped from a list.",
    "unfollowed_by": "The accounts that dropped the key, sorted.",
    "activity_date": "The UTC day: of creation for an account, of arrival for the network.",
    "activity_score": "The weighted sum of the account's actions on that day.",
    "author_npub": "The npub of the note's author.",
    "author_pubkey": "The key of the note's author.",
    "published_at": "When the note says it was created.",
    "published_date": "The UTC day of published_at.",
    "content_preview": "The first characters of the note.",
    "total_zap_msats": "The sum of the zaps' amounts, in thousandths of a sat.",
    "total_zap_sats": "The sum of the zaps' amounts, in sats.",
    "engagement_score": "The weighted sum of the engagement with the note.",
    "total_events": "The sightings of all kinds.",
    "daily_active_users": "The distinct npubs with any event.",
    "follower_count": "The distinct accounts whose recent contact list names the key.",
    "field": "The profile field: username or description.",
    "value": "The field's text, compared exactly.",
    "account_count": "The profiles that have this text.",
    "risk_score": "From 0 to 2. It rises with both frequencies and falls with both follower ratios.",
    **{
        f"{field}_{metric}": template.format(field)
        for field in ("username", "description")
        for metric, template in {
            "frequency": "The profiles with the same {}.",
            "follower_ratio": "The followers over those of the best followed account with the same {}.",
            "flag": "Whether the {} is common and the following small for it.",
        }.items()
    },
    **{
        column: f"The number of {event_label}."
        for event_label, columns in {
            "notes": "notes_published",
            "replies and mentions": "reply_count",
            "reactions": "reactions reactions_sent reaction_count",
            "reposts": "reposts reposts_made repost_count",
            "zap receipts": "zaps zaps_sent_count zap_count total_zap_events",
            "profile events": "profile_updates",
            "contact lists": "contact_list_updates",
        }.items()
        for column in columns.split()
    },
    **{
        f"unique_{suffix}": f"The distinct accounts that signed {event_label}."
        for suffix, event_label in {
            "note_authors": "notes",
            "repliers": "replies and mentions",
            "reactors": "reactions",
            "reposters": "reposts",
            "zappers": "zap receipts",
            "profile_updates": "profile events",
            "contact_updaters": "contact lists",
        }.items()
    },
}
