"""Built-in term lists and character mappings for toxicity scoring."""

# Common English insults and threats, keyed by confidence that one occurrence is abusive. A trailing * is a wildcard.
SEED_TERMS = {
    1.0: (
        "asshole*",
        "bitch*",
        "dickhead*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "hope you die",
        "i will kill you",
        "kill yourself",
        "motherfuck*",
        "piece of shit",
        "scumbag*",
        "slut",
        "whore",
    ),
    0.7: (
        "bastard",
        "bastards",
        "bullshit",
        "cretin",
        "idiot*",
        "imbecile*",
        "moron",
        "morons",
        "scum",
        "shit",
    ),
    0.3: (
        "disgusting",
        "dumb",
        "i hate you",
        "jerk",
        "loser",
        "pathetic",
        "shut up",
        "stupid",
        "worthless",
    ),
    0.15: ("clown", "garbage", "trash", "ugly"),
}

# Allowlist of harmless phrases. Term matches inside these phrases are ignored.
EXCEPTION_PHRASES = (
    "bastard sword",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage bag*",
    "garbage can",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "loser bracket",
    "loser tree*",
    "pathetic fallacy",
    "pond scum",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
)

# Cyrillic, Greek and small-capital letters, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВΒβʙ",
    "c": "сСϲᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "нНһΗʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ",
}

# Leetspeak substitutions. Since 1 can mean either i or l, both letters normalize to i.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "l": "i",
}
