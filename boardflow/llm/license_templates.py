"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license label and the text that identifies it.

    An `exact` template must match word for word. Other templates allow fuzzy matches, except for the required
    phrases in square brackets, which distinguish the notice from those of related licenses.
    """

    label: str
    text: str
    exact: bool = False


# The most common one-line declarations.
BASE_PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Additional license names and identifiers.
PHRASES = (
    Template("agpl-3", "gnu affero general public license", exact=True),
    Template("all-rights-reserved", "all rights reserved", exact=True),
    Template("apache-2", "spdx license identifier apache 2", exact=True),
    Template("cc-by", "cc by 4 0", exact=True),
    Template("cc-by-nc", "creative commons attribution noncommercial", exact=True),
    Template("cc-by-nd", "cc by nd 4 0", exact=True),
    Template("cc-by-sa", "cc by sa", exact=True),
    Template("cc-by-sa", "creative commons attribution sharealike", exact=True),
    Template("cc0", "cc0 1 0", exact=True),
    Template("gpl-2", "gnu general public license version 2", exact=True),
    Template("gpl-3", "gnu general public license version 3", exact=True),
    Template("lgpl", "gnu lesser general public license", exact=True),
    Template("mit", "spdx license identifier mit", exact=True),
)

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
    [GNU General Public] License as published by the Free Software Foundation, [either version {version}] of the
    License, or (at your option) any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the"""

# The grants and standard notices of public licenses, in their published wording.
NOTICES = (
    Template(
        "apache-2",
        """Licensed under [the Apache License], Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd-2-clause", f"{_BSD_CONDITIONS} [distribution. This software] is provided"
    ),
    Template(
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} distribution. Neither the name of the copyright holder nor the names of its
        contributors may be used to [endorse or promote] products derived from this software without specific prior
        written permission.""",
    ),
    Template("gpl-2", _GPL_NOTICE.format(version=2)),
    Template("gpl-3", _GPL_NOTICE.format(version=3)),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    ),
    Template(
        "mpl-2",
        """This Source Code Form is subject to the terms of the [Mozilla Public License], v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into [the public domain]. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary""",
    ),
)

TEMPLATES = (*BASE_PHRASES, *PHRASES, *NOTICES)
