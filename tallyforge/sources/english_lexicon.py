"""A hand-rated English sentiment lexicon, for scoring without a lexicon table.

Base forms are grouped by polarity; inflected forms are derived using spelling rules.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.tables import SCHEMAS

ADJECTIVES = {
    1.0: """awesome breathtaking divine excellent exceptional exquisite extraordinary fabulous
        flawless glorious heavenly immaculate impeccable magnificent marvellous marvelous masterful
        perfect phenomenal priceless sensational spectacular splendid sublime superb wonderful""",
    0.8: """adorable amazing astonishing astounding beautiful blissful brilliant dazzling ecstatic
        elated exhilarating fantastic genius gorgeous great happy hilarious ideal incredible
        ingenious joyful joyous magical majestic outstanding overjoyed radiant remarkable stellar
        stunning supreme terrific tremendous unbeatable unforgettable""",
    0.6: """admirable adept attractive authentic blessed brave charismatic cheerful classy
        compassionate courageous creative delicious delightful elegant eloquent enjoyable epic
        enthusiastic generous gifted glad good graceful gracious grateful handsome heartfelt
        heartwarming heroic iconic imaginative impressive innovative insightful inspirational
        legendary lovable lovely memorable nice passionate precious proud skilful skillful
        successful superior talented thankful timeless triumphant uplifting vibrant wholesome""",
    0.4: """accurate affordable agreeable appealing beneficial bright calm capable catchy clever
        comfortable competent comprehensive confident considerate convenient cool cosy cozy cute
        dependable durable eager educational effective efficient energetic faithful favorable
        favourable fond fortunate friendly gentle genuine healthy helpful honest hopeful humble
        informative intelligent intuitive likeable lively loyal lucky meaningful neat optimistic
        peaceful playful pleasant polished polite positive powerful productive professional
        refreshing reliable respectful rewarding sincere skilled smart smooth strong sturdy stylish
        supportive sweet tasty thorough thoughtful trustworthy useful valuable wise witty
        worthwhile worthy""",
    0.2: """acceptable adequate balanced clean clear concise consistent correct decent easy fair
        fine fresh funny handy harmless interesting logical popular practical precise reasonable
        relevant safe satisfactory sensible solid stable suitable tidy unique warm""",
    -0.2: """awkward bizarre bland blurry cheesy clumsy complicated confusing corny dated difficult
        doubtful dull expensive forgettable hard imperfect loud messy noisy odd outdated
        predictable questionable repetitive rough shaky shallow silly slow strange tired unclear
        uneven unnecessary vague weird""",
    -0.4: """absurd afraid anxious biased bitter buggy careless cheap childish clueless creepy
        dirty dubious fake false faulty flawed flimsy foolish gloomy guilty inaccurate inadequate
        inconsistent inconvenient incorrect ineffective inferior irrelevant jealous lame lazy
        lifeless lonely meaningless mediocre negative nervous overpriced overrated pointless poor
        pretentious sad scary sloppy soulless stale stressful tedious tiresome uncomfortable
        underwhelming unfair unfortunate unfunny unhealthy unhelpful unimpressive uninspired
        uninteresting unlucky unoriginal unreliable unsafe unstable weak wrong""",
    -0.6: """angry arrogant ashamed bad boring cringeworthy cringy dangerous defective dishonest
        disrespectful dumb greedy gross harmful hopeless hostile hurtful ignorant incompetent
        inappropriate lousy obnoxious offensive painful ridiculous rude selfish shoddy tasteless
        toxic tragic ugly unacceptable unhappy unpleasant unprofessional unusable upset useless""",
    -0.8: """abusive brainless corrupt crappy cruel disastrous disgraceful filthy fraudulent
        furious hateful heartbreaking heartbroken heartless idiotic miserable moronic nasty
        outrageous rotten shameful stupid talentless unlistenable unwatchable vicious worthless""",
    -1.0: """abominable abysmal appalling atrocious awful catastrophic deplorable despicable
        disgusting dreadful evil ghastly hideous horrendous horrible horrid horrific insufferable
        intolerable pathetic repugnant repulsive revolting terrible unbearable vile wretched""",
}
VERBS = {
    0.8: "adore amaze captivate cherish dazzle delight enchant mesmerise mesmerize thrill treasure",
    0.6: """admire applaud bless celebrate charm congratulate excel excite fascinate impress inspire
        love praise rejoice thrive""",
    0.4: """amuse appreciate approve benefit cheer comfort encourage enjoy enlighten entertain heal
        improve laugh motivate recommend relax relieve respect satisfy smile soothe succeed win""",
    0.2: "agree help intrigue support thank trust welcome",
    -0.2: "baffle bother confuse disagree distract lack lag struggle",
    -0.4: """blame complain crash criticise criticize damage discourage disturb frighten mislead
        mock neglect regret scare worry""",
    -0.6: """annoy bore bully cheat deceive depress destroy disappoint dislike embarrass fail
        frustrate harm hurt insult irritate offend resent ruin sadden stink suck suffer waste""",
    -0.8: "abuse betray devastate enrage harass hate humiliate infuriate scam sicken terrify",
    -1.0: "despise detest disgust horrify loathe",
}
NOUNS = {
    1.0: "masterpiece perfection",
    0.8: "bliss brilliance excellence gem joy miracle triumph",
    0.6: "banger beauty champion hero inspiration legend pleasure success talent victory winner",
    0.4: "achievement advantage compliment favorite favourite gratitude improvement wisdom",
    -0.2: "drawback glitch pity",
    -0.4: "complaint defect error flaw mess mistake pain problem trouble",
    -0.6: """annoyance boredom coward disappointment embarrassment failure fool frustration
        hypocrite jerk letdown liar loser nonsense ripoff shame""",
    -0.8: "disaster disgrace fraud hatred idiot misery moron nightmare stupidity torture tragedy",
    -1.0: "abomination atrocity catastrophe scum",
}
# Interjections, slang and irregular forms, which are used without inflection.
UNINFLECTED_WORDS = {
    1.0: "best",
    0.6: "bravo congrats congratulations hooray kudos wow yay",
    0.4: "better fun pleased won worth yummy",
    0.2: "alright ok okay",
    -0.2: "meh",
    -0.4: "broken ugh worse",
    -0.6: "cringe stank yuck",
    -0.8: "crap garbage junk rubbish trash",
    -1.0: "worst",
}
# Derived forms whose meaning differs from that of the base word.
EXCLUDED_FORMS = frozenset(
    "clearly fairly hardly hardness hopefully ideally practically".split()
)

# Intensity modifiers, grouped by the multiplier they apply to the next word.
MODIFIERS = {
    1.6: """absolutely amazingly awfully enormously exceptionally extremely hugely immensely
        incredibly insanely remarkably ridiculously terribly tremendously unbelievably utterly""",
    1.3: """completely deeply definitely entirely especially genuinely highly most particularly
        really seriously so such super thoroughly too totally truly very""",
    1.1: "more much pretty quite rather",
    0.6: "bit fairly kinda less little mildly moderately partly relatively slightly somewhat",
    0.3: "barely hardly least scarcely",
}


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon table from the built-in words. Explicit entries override derived forms."""
    derived_scores, explicit_scores = {}, {}
    word_classes = [
        (ADJECTIVES, _adjective_forms),
        (VERBS, _verb_forms),
        (NOUNS, _noun_forms),
    ]
    for words_by_score, inflect in [
        *word_classes,
        (UNINFLECTED_WORDS, lambda word: ()),
    ]:
        for word, polarity in _iter_word_scores(words_by_score):
            explicit_scores[word] = polarity
            derived_scores |= dict.fromkeys(inflect(word), polarity)
    polarities = {
        word: derived_scores[word]
        for word in derived_scores
        if word not in EXCLUDED_FORMS
    } | explicit_scores
    intensities = dict(_iter_word_scores(MODIFIERS))
    entries = [
        {
            "word": word,
            "polarity": polarities.get(word),
            "intensity": intensities.get(word),
        }
        for word in polarities | intensities
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(entries), SCHEMAS["english_lexicon"]
    )


def _iter_word_scores(words_by_score: dict[float, str]) -> Iterator[tuple[str, float]]:
    return (
        (word, score)
        for score, words in words_by_score.items()
        for word in words.split()
    )


def _noun_forms(word: str) -> list[str]:
    return [
        (
            _add_suffix(word, "es")
            if re.search(r"(s|x|ch|sh|[^aeiou]y)$", word)
            else f"{word}s"
        )
    ]


def _verb_forms(word: str) -> list[str]:
    return [*_noun_forms(word), _add_suffix(word, "ed"), _add_suffix(word, "ing")]


def _adjective_forms(word: str) -> list[str]:
    adverb = re.sub(
        r"icly$", "ically", re.sub(r"(?<=[^aeiou])lely$", "ly", _add_suffix(word, "ly"))
    )
    comparison_forms = (
        [_add_suffix(word, "er"), _add_suffix(word, "est")] if len(word) <= 6 else []
    )
    return [adverb, _add_suffix(word, "ness"), *comparison_forms]


def _add_suffix(word: str, suffix: str) -> str:
    """Add a suffix, changing y to i, dropping a silent e or doubling a consonant as needed."""
    if re.search(r"[^aeiou]y$", word) and suffix != "ing":
        return f"{word[:-1]}i{suffix}"
    if (
        suffix[0] in "ei"
        and word.endswith("e")
        and not (word.endswith("ee") and suffix == "ing")
    ):
        return word[:-1] + suffix
    if suffix[0] in "ei" and re.fullmatch(r"[^aeiou]*[aeiou][^aeiouwxy]", word):
        return word + word[-1] + suffix
    return word + suffix
