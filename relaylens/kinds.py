"""Protocol event kinds and their count columns in reports."""

PROFILE = 0
NOTE = 1
CONTACT_LIST = 3
DELETION = 5
REPOST = 6
REACTION = 7
ZAP = 9735

# Count column for each kind of account action.
ACTION_COLUMNS = {
    NOTE: "notes_published",
    REACTION: "reactions_sent",
    REPOST: "reposts_made",
    ZAP: "zaps_sent_count",
    PROFILE: "profile_updates",
    CONTACT_LIST: "contact_list_updates",
}

# Count column for each kind of note engagement. A note that references another note is a reply.
ENGAGEMENT_COLUMNS = {
    REACTION: "reaction_count",
    REPOST: "repost_count",
    NOTE: "reply_count",
    ZAP: "zap_count",
}
