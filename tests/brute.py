"""Plain-Python statements of the session rules, for brute-force comparison."""

import datetime

OPEN = "app_open"
PURCHASE = "purchase"


def _key(row):
    user, event_id, time, event_type = row[0], row[1], row[2], row[3]
    return (time is not None, time or datetime.datetime.min, event_type != OPEN, event_id)


def assign(rows):
    """rows: (userId, eventId, eventTime, eventType, campaignId, channelId, purchaseId).

    Returns the rows with sessionId appended, in input order.
    """
    by_user = {}
    for i, row in enumerate(rows):
        by_user.setdefault(row[0], []).append(i)
    session = [None] * len(rows)
    for indexes in by_user.values():
        for i in indexes:
            best = None
            for j in indexes:
                if rows[j][3] == OPEN and _key(rows[j]) <= _key(rows[i]):
                    if best is None or _key(rows[j]) > _key(rows[best]):
                        best = j
            session[i] = None if best is None else "s" + rows[best][1]
    return [row + (session[i],) for i, row in enumerate(rows)]


def session_rows(tagged):
    """Flattened session summaries: (sessionId, campaignId, channelId, purchaseId)."""
    heads, ids, seen = {}, {}, []
    for row in tagged:
        sid = row[7]
        if sid not in heads:
            heads[sid] = None
            ids[sid] = []
            seen.append(sid)
        if row[3] == OPEN and row[4] is not None and row[5] is not None:
            pair = (row[4], row[5])
            if heads[sid] is None or pair > heads[sid]:
                heads[sid] = pair
        if row[3] == PURCHASE and row[6] is not None:
            ids[sid].append(row[6])
    out = []
    for sid in seen:
        campaign, channel = heads[sid] or ("", "")
        for pid in ids[sid] or [None]:
            out.append((sid, campaign, channel, pid))
    return out
