"""Default boilerplate terms for Belgian company sites, used when no term lists are provided.

Each entry is applied in a separate pass over the text, so order and duplicates are significant.
"""

# Cookie banner and page footer terms, in Dutch and English.
COOKIE_TERMS = """
    accepteer accepteren accept advertenties advertisements analyse analyze analytics analytische
    analytisch bepaalde certain bezoeker visitor belgian browser cookies cookie copyright choose
    kies kiezen delen share derden third parties party disclaimer functioneel functional
    functionele functioneren function gebruik gebruiker gebruikt use user used inhoud content
    instellingen settings klikken click login register registreer necessary noodzakelijk
    noodzakelijke opgeslagen opslaan save saved pagina page policy beleid privacy relevante
    relevant social sociaal sociale store opslaan toestemming consent voorkeuren preference
    preferences website websites algemene voorwaarden aanmelden account gegevens www com contact
    contacteer websites gebruiken this these that cookieverklaring toggle more about rights
    reserved privacy support ondersteuning copyright cookiebeleid nl fr eng de gdpr sitemap
""".split()

# Copyright notice terms.
COPYRIGHT_TERMS = """
    auteursrecht auteursrechten auteurswet auteursrechtelijk auteursrechtbescherming
    auteursrechtinbreuk copyrightmelding auteursrechtclaim auteursrechtverklaring
    auteursrechtvermelding copyright
""".split()

# JavaScript keywords and globals that leak into extracted page text.
SCRIPT_TERMS = """
    javascript js script document function var let const window alert console return true false
    if else for while break continue try catch finally throw new this class instanceof typeof
    delete in async await import export module default static extends super break case switch
    default yield debugger Infinity NaN isFinite isNaN parseInt parseFloat undefined
""".split()
