"""Wordings by which licenses are recognised: usual notices, then opening passages."""

LICENSES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. Licensed under the Apache License, Version 2.0 "
                  "(the \"License\"); you may not use this file except in compliance with the License. You may "
                  "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                  "applicable law or agreed to in writing, software distributed under the License is distributed on "
                  "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
                  "SPDX-License-Identifier: Apache-2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Redistribution and use in source and binary forms, "
                    "with or without modification, are permitted provided that the following conditions are met: "
                    "Redistributions of source code must retain the above copyright notice, this list of conditions "
                    "and the following disclaimer. SPDX-License-Identifier: BSD-3-Clause",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License. SPDX-License-Identifier: CC-BY-4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons "
                    "Attribution-NonCommercial 4.0 International License. SPDX-License-Identifier: CC-BY-NC-4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons "
                    "Attribution-ShareAlike 4.0 International License. SPDX-License-Identifier: CC-BY-SA-4.0",
    "CC0-1.0": "Released under CC0 1.0. To the extent possible under law, the author has waived all copyright and "
               "related or neighboring rights to this work. Dedicated to the public domain. "
               "SPDX-License-Identifier: CC0-1.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free "
               "software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
               "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
               "any later version. SPDX-License-Identifier: GPL-3.0",
    "MIT": "Released under the MIT License. Permission is hereby granted, free of charge, to any person obtaining a "
           "copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and/or sell copies of the Software. The above copyright notice and this "
           "permission notice shall be included in all copies or substantial portions of the Software. "
           "SPDX-License-Identifier: MIT",
    "all-rights-reserved": "All rights reserved. Copyright. No part of this publication may be reproduced without "
                           "prior written permission.",
}
