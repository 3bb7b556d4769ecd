-- Each text with its decimals closed up and its units in one spelling.
-- uses: raw_texts
SELECT raw, (raw)
    .regexp_replace('([0-9]) *\. *([0-9])', '\1.\2', 'g')
    .regexp_replace('([0-9]) *(inches|inch|in|'')\.?', '\1in. ', 'g')
    .regexp_replace('([0-9]) *(foot|feet|ft|'''')\.?', '\1ft. ', 'g')
    .regexp_replace('([0-9]) *(pounds|pound|lbs|lb)\.?', '\1lb. ', 'g')
    .regexp_replace('([0-9]) *(square|sq) ?\.?(feet|foot|ft)\.?', '\1sq.ft. ', 'g')
    .regexp_replace('([0-9]) *(cubic|cu) ?\.?(feet|foot|ft)\.?', '\1cu.ft. ', 'g')
    .regexp_replace('([0-9]) *(gallons|gallon|gal)\.?', '\1gal. ', 'g')
    .regexp_replace('([0-9]) *(ounces|ounce|oz)\.?', '\1oz. ', 'g')
    .regexp_replace('([0-9]) *(centimeters|cm)\.?', '\1cm. ', 'g')
    .regexp_replace('([0-9]) *(milimeters|mm)\.?', '\1mm. ', 'g')
    .regexp_replace('([0-9]) *(°|degrees|degree)\.?', '\1 deg. ', 'g')
    .regexp_replace('([0-9]) *v\.?', '\1 volt. ', 'g')
    .regexp_replace('([0-9]) *(wattage|watts|watt)\.?', '\1 watt. ', 'g')
    .regexp_replace('([0-9]) *(amperes|ampere|amps|amp)\.?', '\1 amp. ', 'g')
    .regexp_replace('([0-9]) *(qquart|quart)\.?', '\1 qt. ', 'g')
    .regexp_replace('([0-9]) *(hours|hour|hrs.)\.?', '\1 hr ', 'g') AS text
FROM raw_texts
