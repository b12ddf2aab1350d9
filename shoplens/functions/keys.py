"""User keys.

The snapshot groups activity by a text key made of the account id and the
lower-cased email. The key is deliberately plain text and never NULL:

* rows with neither an account id nor an email all share the key ``'||'``;
* only the email is lower-cased (Unicode rules); nothing is trimmed, so an
  email with a stray space forms a different key;
* one account whose email changes or is missing falls under several keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_key(user_id: Column | str = "user_id", email: Column | str = "email") -> Column:
    """``(user_id or '') + '||' + lower(email or '')``."""
    uid = F.coalesce(_col(user_id).cast("string"), F.lit(""))
    mail = F.lower(F.coalesce(_col(email).cast("string"), F.lit("")))
    return F.concat(uid, F.lit(KEY_SEPARATOR), mail)


def hashed_user_key(
    user_id: Column | str = "user_id",
    email: Column | str = "email",
    anonymous_id: Column | str = "anonymous_id",
) -> Column:
    """Stable SHA-256 key over account id, lower-cased email and device id.

    The three values are serialised as a JSON object before hashing, so a
    separator inside a value or a NULL versus an empty string can never make
    two different identities collide, and the key does not expose the email.
    """
    ident = F.struct(
        _col(user_id).cast("string").alias("user_id"),
        F.lower(_col(email).cast("string")).alias("email"),
        _col(anonymous_id).cast("string").alias("anonymous_id"),
    )
    return F.sha2(F.to_json(ident), 256)
