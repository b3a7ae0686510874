"""Batch and streaming sentiment analysis of short posts by topic, nationally and per region."""

from topicpulse.functions.valence import Thresholds, ValenceRules
from topicpulse.rules import Rules
from topicpulse.session import build_session
from topicpulse.sources.tables import Tables

__all__ = ["Rules", "Tables", "Thresholds", "ValenceRules", "build_session"]
