"""Structured Streaming versions of the session fact, the engagement aggregates,
the player profiles and event de-duplication, fed by a folder of arriving files."""
