"""Gold layer: a star schema with four dimensions and the lead fact table, in two variants.

The *classic* schema deduplicates members before normalising them. ``Ana`` and ``ana`` become two members with the same
join key, so the join fans out and duplicates their leads, and leads with a missing key are unmatched. Use it to
reproduce existing reports. The *conformed* schema has one member per join key, including unknown members, so its fact
table has exactly one row per lead and no null foreign keys. Use it for all new work.
"""
