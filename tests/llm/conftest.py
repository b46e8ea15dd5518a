from __future__ import annotations

import pytest


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run the test against both the small-data and large-data code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
