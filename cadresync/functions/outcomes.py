"""Possible outcomes of a service request."""

FOUND = "found"
NOT_FOUND = "not_found"
FAULT = "fault"
MALFORMED = "malformed"
NO_BODY = "no_body"
EXHAUSTED = "exhausted"
