"""DataFrame transformations for bot detection.

The operators share a few column names. A *group* is a ``(query_text, url)`` pair, where a null
``url`` represents requests without a click. *Members* are ``(query_text, url, user_id)`` rows, and
the *cells* of a group's matrix add ``cell_query`` and ``submits``. Stored matrices are keyed by
``(query_id, url_id)``, so operators that support both forms take the group key columns as ``keys``.
"""

GROUP = ("query_text", "url")
GROUP_ID_KEYS = ("query_id", "url_id")
MEMBERSHIP_KEYS = (*GROUP, "user_id")
