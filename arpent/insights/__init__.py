"""Market insights derived from the monthly statistics in the serving table.

Every function takes ``months``: serving rows filtered to one version per scope, as returned by
:func:`arpent.scopes.filter_latest_version`.
"""
