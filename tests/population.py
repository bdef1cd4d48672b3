"""Synthetic player data for model training: statistics depend on skill, and activity depends on engagement."""

import math
import random

from tests.awkward_tables import LADDER
from tests.support import at

_NUM_PLAYERS = 1_500
_NUM_DAYS = 28
_EDGE_CASE_NUMBERS = (None, math.nan, math.inf, 0.0, -3.0, 0.5)
_EDGE_CASE_TIERS = (None, "", "Unplaced")


def _generate_record(rng: random.Random, doc_id: int) -> dict:
    tier_index = rng.randrange(len(LADDER))
    skill = tier_index / len(LADDER) + rng.gauss(0, 0.1)
    matches = rng.randrange(5, 300)
    kills = matches * (6 + 6 * skill)
    counters = {
        "kills": kills,
        "deaths": matches * (11 - 2 * skill),
        "assists": matches * 4,
        "traded": matches * 3,
        "headshots": kills * (0.2 + 0.2 * skill),
        "damage": kills * 150,
        "damage_received": matches * 1_500,
    }
    record = {
        name: float(round(total * rng.gauss(1, 0.05)))
        for name, total in counters.items()
    }
    record["matches"] = float(matches)
    if rng.random() < 0.05:
        record[rng.choice(list(record))] = rng.choice(_EDGE_CASE_NUMBERS)
    tier = (
        rng.choice(_EDGE_CASE_TIERS) if rng.random() < 0.05 else LADDER[tier_index][0]
    )
    return record | {"player": f"player {doc_id}", "tier": tier, "doc_id": doc_id}


def population() -> dict[str, list[dict]]:
    """Generate ``player_stats`` and ``stat_updates``. Some updates have a null player; a third duplicate one row."""
    rng = random.Random(11)
    player_stats = [_generate_record(rng, doc_id) for doc_id in range(_NUM_PLAYERS)]
    updates = []
    for record in player_stats:
        activity_rate = rng.random() ** 2 / 2
        for day in (day for day in range(_NUM_DAYS) if rng.random() < activity_rate):
            player = None if rng.random() < 0.02 else record["player"]
            ingest_metadata = {
                "seq": len(updates),
                "received_at": at(days=day + rng.random()),
            }
            updates.append(record | ingest_metadata | {"player": player})
    return {
        "player_stats": player_stats,
        "stat_updates": updates + updates[:1] * (len(updates) // 2),
    }
