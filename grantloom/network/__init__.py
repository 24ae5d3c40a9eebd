"""Graph algorithms over organisations, linked by a shared project (partners) or a shared name.

A project with n organisations implies n(n-1)/2 partnerships, so these algorithms pass messages through
projects instead of enumerating the pairs. See `partners` for the one bounded exception.
"""
