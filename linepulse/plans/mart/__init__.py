"""The KPI mart definition and the jobs that build, backfill and maintain it."""
