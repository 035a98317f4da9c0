"""Pipelines that run several jobs in a fixed order. Scheduling is left to cron or an orchestrator."""

from sobremesa.plans.backlog import request_backlog_apply
from sobremesa.plans.daily import daily_refresh

__all__ = ["daily_refresh", "request_backlog_apply"]
